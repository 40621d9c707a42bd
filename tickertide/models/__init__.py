"""Models trained on posts, headlines and stored historical data."""
