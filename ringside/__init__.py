"""Spark jobs that turn stored captures of a combat-sports statistics site into
clean tables of events, fights, fighters and fight histories, and keep them
up to date."""
