"""crashlens: road-crash analytics on Spark.

Loads the six police crash extracts (units, persons, charges, damages, endorsements and
restrictions), answers road-safety questions on them as lazy DataFrame plans, profiles and
cleans the raw extracts, ingests them as streams, and writes the answers as a report.
"""

__version__ = "0.1.0"
