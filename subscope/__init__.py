"""subscope: Spark jobs for subscription-customer data.

Turns raw customer exports (price list, renewals, supplemental client
records, live accounts) into typed, deduplicated tables, audits their
quality, and answers renewal, churn and lifetime-value questions with
DataFrame plans that Catalyst can optimise and that scale out.
"""

__version__ = "0.1.0"
