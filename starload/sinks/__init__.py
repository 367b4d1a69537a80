"""Writers: the versioned warehouse store and database publishing."""
