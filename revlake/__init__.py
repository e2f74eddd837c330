"""revlake: product-review analytics on Spark.

Raw reviews and product metadata flow through Bronze (as landed), Silver
(cleaned, one row per distinct review, joined to one metadata row per
product) and Gold (yearly marts, and a 72-column enriched review fact that
feeds the dashboard views).  Every query is a lazy DataFrame function, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans
partial aggregation before each shuffle.
"""

from revlake.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
