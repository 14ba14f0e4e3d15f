"""DataFrame operators: records, relational steps, counts, profiling and sketches."""
