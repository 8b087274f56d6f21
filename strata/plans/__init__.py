"""The curriculum warehouse: loads, detail builds, reports, audits and jobs."""
