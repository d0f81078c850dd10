"""DataFrame -> DataFrame operators.  None of them collects call-level rows."""
