"""driftline: a Spark-native product-analytics pipeline.

Raw drops of five product feeds (events, users, subscriptions, experiment
assignments, support tickets) land in bronze, are validated against data
contracts into silver (bad rows go to quarantine), and are published as gold
metric tables, with keyword classification of support text, quality checks,
an audit trail and safe reruns for late data.  Every step is a DataFrame
transformation planned by Catalyst; nothing passes data through the driver.
"""

__all__ = ["contracts", "functions", "operators", "plans", "session", "sources", "streaming"]
