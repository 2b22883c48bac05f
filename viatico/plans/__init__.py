"""The travel-cost warehouse: staging, extracts, integration, publishing and reports."""
