"""Readers: recorded tables, the bar topic (Kafka or files), listing pages."""
