"""bookprep: profile, clean and merge booking tables from several source systems on Spark.

Every operator is a plain function from DataFrames (or Columns) to DataFrames (or Columns),
built from Spark's own expressions so that Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
