"""fundscope: fund factor exposure, industry allocation and credit-risk segmentation on Spark.

Every job is a composition of DataFrame operations that processes all funds,
stocks and applicants in one plan; see the README for the job list.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
