"""cropscope: Spark-native analytics for agricultural production records.

The library turns raw crop report rows (state, district, crop, year, season,
area, production, yield) into a clean, encoded table; ranks crops, states and
seasons; trains and evaluates a random-forest yield model; and answers crop
advice requests in batch or as a stream.  Every step is a DataFrame plan, so
Spark's optimizer and scheduler decide how it runs.

Modules:
    functions  column expressions (strict number parsing, trimming, bands)
    sources    readers and writers for reports, requests and calendars
    operators  DataFrame -> DataFrame building blocks
    plans      named queries over a table folder, and whole batch jobs
    streaming  continuous versions of cleaning, trends and recommendations
"""

__version__ = "0.1.0"
