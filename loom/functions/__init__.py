"""Column expressions shared by the operators: strict integer parsing, report
formatting, planar distance, hash-based sampling and UTC time arithmetic. All
are built-in Spark expressions, so they stay inside whole-stage code generation."""
