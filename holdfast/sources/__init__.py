"""Readers and writers for CSV deliveries, warehouse tables and published outputs."""
