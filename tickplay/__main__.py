from tickplay.cli import main

main()
