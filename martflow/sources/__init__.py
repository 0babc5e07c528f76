"""Reading message tables and writing topics, keyed tables and archives."""
