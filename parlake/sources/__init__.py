"""Readers for landed deliveries: archive-member tables, CSV text, archives and feed logs."""
