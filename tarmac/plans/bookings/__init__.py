"""Create bookings and passengers from round-trip requests, and repair existing records."""
