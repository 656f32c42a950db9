"""Generic distributed operators, independent of the census and web traffic domains."""
