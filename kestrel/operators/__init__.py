"""DataFrame operators: functions from DataFrames to DataFrames, declared lazily."""
