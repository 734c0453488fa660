"""Pipeline jobs that move data from the landing zone through the bronze, silver and gold layers."""
