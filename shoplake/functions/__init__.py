"""Column expressions shared by the operators: UTC calendar keys, money and
ratio arithmetic, event-type measures and exact percentiles."""
