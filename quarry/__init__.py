"""quarry: cleaning, profiling and reporting jobs on Spark DataFrames."""
