"""bugscope: issue-tracker analytics on Spark.

Loads bug reports and their attribute change logs, reconstructs each
report's state at filing and at closure, profiles reassignments and
resolution times, predicts severity and priority from text and metadata,
and ranks likely duplicates among the reports open at filing time.

Every job is a DataFrame plan: Catalyst prunes and pushes down, and the
shuffles are keyed on report id (or reporter, product) so the work spreads
across a cluster.
"""

__all__ = ["schemas", "session"]
