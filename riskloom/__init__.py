"""riskloom: Spark-native fraud and filing-risk analytics.

Two data products built as plain DataFrame jobs: medical claims scored for provider fraud, and company
filings read as an event stream and scored for risk.
"""
