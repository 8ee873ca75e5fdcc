"""Silver and gold transformations, defined as lazy DataFrame plans shared by batch and streaming jobs."""
