"""Reports and models built on the operators. Like the operators, they take and return DataFrames."""
