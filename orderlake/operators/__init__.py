"""Generic DataFrame operators: quality steps, skew-aware joins, profiles and rankings."""
