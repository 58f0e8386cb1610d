"""Spark analytics for metered vehicle subscriptions.

Daily telematics snapshots of a yearly, distance-capped subscription scheme
become a status table with reset-aware distances, cleaned revocations, term
and revocation counts and term completion, plus reports on data quality,
allowances, the enrolment registry and streaming updates.
"""

__version__ = "0.1.0"
