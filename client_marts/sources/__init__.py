"""Reading and checking the inputs, table sinks and merged tables."""
