"""The star schema: one fact per report and activity, with company and activity dimensions."""
