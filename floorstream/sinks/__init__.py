"""Writers for the floor streams, the document store and its maintenance."""
