"""DataFrame-to-DataFrame operators: reports, marts, profiling, star construction and checks."""
