"""The overview and duration reports, their dashboards and the report service."""
