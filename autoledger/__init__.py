"""Dealership sales warehouse on Spark.

Loads a flat feed of car sales, cleans and splits its free-text fields,
builds a fact and six dimensions with dense ids, audits declared rules and
referential integrity, and answers pricing, customer and completeness reports
in exact decimals, all with DataFrame operations that scale out.
"""

__version__ = "0.1.0"
