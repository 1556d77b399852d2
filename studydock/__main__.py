from studydock.cli import main

main()
