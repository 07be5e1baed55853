"""Column expressions shared by the operators (money, time, payments, categories)."""
