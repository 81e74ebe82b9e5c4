"""Jobs that build the floor and camera documents."""
