"""Reports on the data model and site activity. Input DataFrames can be read from storage or built on demand."""
