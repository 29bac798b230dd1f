"""Group reports into disruptions by proximity in time and location."""
