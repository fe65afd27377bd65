"""Generic DataFrame operators, independent of the usage and energy domains."""
