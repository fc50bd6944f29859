"""Defaults for reproducible trial runs against the synthetic sample database.

A production migration must pass its own keys and run time; the CLI enforces this.
"""

from datetime import datetime

from tableshift.functions.crypto import Secret

# Start of the simulated maintenance window.
RUN_TIME = datetime(2026, 3, 15, 2, 30)

# Dummy keys for the sample database. They provide no security.
DEMO_KEY = Secret(b"clinic-test-key1")
DEMO_NEXT_KEY = Secret(b"clinic-test-key2")
DEMO_INDEX_KEY = Secret(b"clinic-index-key")
