"""Graph and table operators, each a function of DataFrames or a Graph."""
