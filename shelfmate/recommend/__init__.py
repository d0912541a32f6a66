"""Item-based recommendations and their backtests."""
