"""Generic DataFrame operators the retail jobs are composed of."""
