"""DataFrame -> DataFrame operators over whole collections."""
