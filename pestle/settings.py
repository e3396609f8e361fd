"""Business defaults shared by the reports. All datetimes are timezone-naive and in UTC."""

from datetime import datetime, timedelta

# Default as-of time. Reports never read the system clock, so that runs are reproducible.
AS_OF = datetime(2025, 2, 28, 10, 0)

# Local time minus UTC.
UTC_OFFSET = timedelta(hours=5, minutes=30)

HOME_CITY_ID = 13

# Warehouse codes of the central depots.
DEPOT_CODES = ("501", "502")

# External systems whose calls are monitored for failures.
MONITORED_SYSTEMS = ("Erp", "Wms", "Courier")

FIRST_ORDER_CAMPAIGN = "first_order"

# Agents add this tag to the delivery remarks of orders they place by phone.
AGENT_TAG = "AGENTDESK"

# Local midnight on 2024-01-01, the window start for the "since last year" reports.
START_OF_2024 = datetime(2023, 12, 31, 18, 30)
