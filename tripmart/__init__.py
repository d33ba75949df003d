"""tripmart: a Spark-native logistics trip warehouse.

Cleans raw trip exports (mixed timestamp formats, missing values, junk
strings), loads them insert-only into a star schema of four dimensions and
one fact, checks keys and domains, and reports on trip volume, busy lanes,
travel time and delay.  Everything runs as DataFrame plans on Spark.
"""

__version__ = "0.1.0"
