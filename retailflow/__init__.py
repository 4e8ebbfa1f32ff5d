"""Retail data products on Spark.

Builds joined and aggregated retail tables (order detail, summaries, customer
profiles, stock positions, product performance, histograms, cross-dimensional
sales) from normalized snapshot tables or from a log of their row changes, keeps
them current as changes arrive, and answers the operational and analytical
queries run over them.
"""

from retailflow.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
