"""Column expressions: native Spark expressions usable in select, filter and
higher-order lambdas alike."""
