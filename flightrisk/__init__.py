"""flightrisk: a Spark-native flight-incident warehouse.

Raw operator, airport, aircraft and incident records are cleaned into typed
silver tables, shaped into a star schema with surrogate keys and Unknown
members, and reported as yearly risk by operator, airport, aircraft, flight
phase, weather and event type, together with data-quality reports, constraint
checks, run history, streaming maintenance and a few approximate and
text-analytics jobs.  Every step is a DataFrame transform on built-in Spark SQL.
"""

__version__ = "0.1.0"
