"""Column expressions: money, periods, note logs and display formats."""
