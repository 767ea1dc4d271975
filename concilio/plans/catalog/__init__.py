"""Map the films and series in the content catalog to registry ids."""
