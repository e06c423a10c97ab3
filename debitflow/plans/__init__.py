"""Whole jobs. Each public job function takes (spark, data_dir) plus keyword
parameters with the defaults of the published schedule, reads the landed
tables below data_dir and returns its result as a DataFrame."""
