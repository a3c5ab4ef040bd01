"""Generic DataFrame operators that keep results exact and tasks balanced under heavy key skew."""
