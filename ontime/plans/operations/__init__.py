"""Aircraft and airport operations: traffic, taxiing, turnarounds and connections."""
