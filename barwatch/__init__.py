"""barwatch: daily price/volume anomaly scanning on Spark.

Raw vendor feeds (constituent lists, price responses, news) are landed as dated
bronze snapshots, reconciled into silver tables, turned into rolling signals,
scored, ranked and summarised as text briefs. Every step is a DataFrame
transformation so Catalyst plans the whole job.
"""

from barwatch.settings import Settings

__all__ = ["Settings"]
