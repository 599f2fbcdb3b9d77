"""Training-data operators over document and web-page tables, and the pipeline built from them."""
