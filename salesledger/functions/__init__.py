"""Column expressions shared by the operators: money, text, calendar and ranking."""
