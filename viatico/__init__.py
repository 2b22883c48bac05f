"""viatico: a Spark-native country travel-cost warehouse.

Raw sources (cost documents exported per continent, burger-price JSON files and two
spreadsheet sheets) are cleaned, flattened, joined on the country name, checked and
published as one table, then summarised by ranking and continent reports.  Every step
is a DataFrame function built from Spark's own operators, so the same code runs on a
laptop session and on a large cluster.
"""

__version__ = "0.1.0"
