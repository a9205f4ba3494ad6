"""encore: a PySpark star-schema ETL and analytics library for a music streaming service.

It turns a song catalog and the app's activity log into a songplays fact with
song, artist, user and time dimensions stored as partitioned Parquet, and
answers listening, engagement and data-quality questions over them.  All
work is expressed with the DataFrame API so Catalyst plans and Spark
distributes it.
"""

__version__ = "0.1.0"
