"""Writers for the bronze, silver and gold areas and the keyed stores."""
