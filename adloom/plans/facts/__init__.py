"""Load and maintain the ad fact table and the ad dimension."""
