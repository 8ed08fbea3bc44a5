"""armwatch: small-then-large card fraud detection on Apache Spark.

A transaction is *small* or *large* under a rule; a small one arms its account and
a large one that follows soon after (optionally in the same zip code) raises an
alert.  The package runs that rule over stored tables with DataFrame operations
and over live feeds with Structured Streaming state, plus the reports a fraud
team needs around it (sequence explanations, data-quality checks, threshold
tuning and alert summaries).
"""

from armwatch.rules import BASIC, SAME_ZIP, Rule

__all__ = ["BASIC", "SAME_ZIP", "Rule"]
