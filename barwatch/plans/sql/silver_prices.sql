-- Clean daily bars: per (symbol, date) the row of the newest landing, then the
-- largest volume, close, high, low, open and adjusted close (nulls lowest).
SELECT symbol, date, open, high, low, close, adj_close, volume
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, date
        ORDER BY CAST(ingestion_date AS DATE) DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
                 high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST,
                 adj_close DESC NULLS LAST
    ) AS rn
    FROM price_bars
) t
WHERE rn = 1
