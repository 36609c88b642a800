"""Generic DataFrame operators that are independent of the flight schema and stay exact under key skew."""
