"""Drought and weather analytics over keyed silver tables or the county-week panel."""
