"""The order domain composed from operators, and the jobs and pipeline that run it."""
